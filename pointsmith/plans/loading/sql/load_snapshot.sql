WITH described AS (
    SELECT 'transacoes' AS table_name, *
    FROM (UNPIVOT (SELECT $column_statistics FROM transacoes) ON *)
    UNION ALL
    SELECT 'clientes', * FROM (UNPIVOT (SELECT $column_statistics FROM clientes) ON *)
    UNION ALL
    SELECT 'transacao_produto', *
    FROM (UNPIVOT (SELECT $column_statistics FROM transacao_produto) ON *)
    UNION ALL
    SELECT 'produtos', * FROM (UNPIVOT (SELECT $column_statistics FROM produtos) ON *)
)
SELECT table_name, name AS column_name, value.* FROM described
