SELECT 'transacoes' AS table_name, count(*) AS row_count FROM transacoes
UNION ALL SELECT 'clientes', count(*) FROM clientes
UNION ALL SELECT 'transacao_produto', count(*) FROM transacao_produto
UNION ALL SELECT 'produtos', count(*) FROM produtos
