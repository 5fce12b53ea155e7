SELECT transaction_id, customer_id, points, created_text, source_system,
    (SELECT count(*) FROM lines WHERE lines.transaction_id = kept.transaction_id) AS line_count,
    NULL::BIGINT AS change_id
FROM transactions kept ANTI JOIN deciding_changes ON idtransacao = transaction_id
UNION ALL
SELECT idtransacao, idcliente, qtdepontos, dtcriacao, descsistemaorigem,
    coalesce(len(linhas), 0), idmudanca
FROM deciding_changes WHERE operacao <> 'D'
