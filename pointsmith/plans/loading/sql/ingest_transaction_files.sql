WITH split AS (
    SELECT idlinha, arquivo, texto, [nullif(part, '') FOR part IN string_split(texto, ';')] AS parts
    FROM transacoes_csv
),
judged AS (
    SELECT *,
        [CASE WHEN regexp_full_match(part, '-?[0-9]+') THEN try_cast(part AS BIGINT) END
            FOR part IN parts[1:3]] AS numbers,
        CASE WHEN coalesce(texto, '') = '' THEN 'blank'
            WHEN parts[1] = 'idtransacao' THEN 'header'
            WHEN len(parts) <> 5 THEN 'bad_shape'
            WHEN numbers[1] IS NULL OR list_count(numbers) < list_count(parts[1:3])
                THEN 'bad_number' END AS fault
    FROM split
)
SELECT idlinha AS line_id, arquivo AS file_name,
    CASE WHEN numbers[1] IN (SELECT idtransacao FROM transacoes) THEN 'known'
        WHEN idlinha > min(idlinha) OVER (PARTITION BY numbers[1]) THEN 'repeat'
        ELSE 'accepted' END AS status,
    numbers[1] AS transaction_id, numbers[2] AS customer_id, numbers[3] AS points,
    parts[4] AS created_text, parts[5] AS source_system
FROM judged WHERE fault IS NULL
UNION ALL BY NAME
SELECT idlinha AS line_id, arquivo AS file_name, fault AS status FROM judged WHERE fault IS NOT NULL
