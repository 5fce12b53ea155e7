WITH inserts AS (
    SELECT DISTINCT idmudanca, dtregistro::DATE AS log_date,
        date_diff('second', moment, date_trunc('second', dtregistro)) AS delay
    FROM transacoes_delta LEFT JOIN readings ON text = dtcriacao WHERE operacao = 'I'
)
SELECT log_date, count(*) AS inserts, count(*) - count(delay) AS untimed,
    count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day, count(*) FILTER (delay > 604800) AS over_week,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS delay_p50,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS delay_p99,
    max(delay) AS delay_max
FROM inserts GROUP BY log_date
