WITH uses AS (
    SELECT idmudanca, date_trunc('hour', dtregistro) AS hour_start,
        unnest(CASE WHEN len(linhas) > 0 THEN linhas ELSE [NULL] END).idproduto AS product_id
    FROM (SELECT DISTINCT ON (idmudanca) * FROM transacoes_delta WHERE operacao = 'I')
)
SELECT hour_start, category, count(*) AS uses, count(DISTINCT idmudanca) AS changes
FROM uses LEFT JOIN products USING (product_id) GROUP BY ALL
