{
    'row_count': count(*),
    'null_count': count(*) - count(COLUMNS(*)),
    'distinct_count': count(DISTINCT COLUMNS(*)),
    'empty_count': CASE WHEN typeof(any_value(COLUMNS(*))) = 'VARCHAR'
        THEN count(CASE WHEN COLUMNS(*)::VARCHAR = '' THEN 1 END) END,
    'total_bytes': CASE WHEN typeof(any_value(COLUMNS(*))) = 'VARCHAR'
        THEN coalesce(sum(strlen(COLUMNS(*)::VARCHAR)), 0)::BIGINT END
}
