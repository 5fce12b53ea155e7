-- The source tables under the names that jobs use, with their text timestamps read.
WITH readings AS (
    SELECT text,
        CASE WHEN regexp_matches(text, '^\d{4}-\d\d-\d\d') AND text >= '0001'
            THEN try_cast(left(text, 10) AS DATE) END AS day,
        CASE WHEN regexp_full_match(text[11:19], '([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)? *')
            THEN day + coalesce(try_cast(text[12:19] AS TIME), TIME '00:00:00') END AS moment
    FROM (
        SELECT dtcriacao AS text FROM transacoes
        UNION SELECT dtcriacao FROM transacoes_delta
        UNION SELECT dtcriacao FROM clientes
        UNION SELECT dtcriacao FROM clientes_delta
        UNION SELECT dtatualizacao FROM clientes
        UNION SELECT dtatualizacao FROM clientes_delta
    )
),
transactions AS (
    SELECT idtransacao AS transaction_id, idcliente AS customer_id, qtdepontos AS points,
        dtcriacao AS created_text, descsistemaorigem AS source_system, day, moment,
        (DATE '2025-06-30' - day) + 0.75::DOUBLE AS age,
        date_trunc('month', day)::DATE AS month,
        dayofweek(moment)::VARCHAR AS weekday_code,
        ($period_of_moment) AS day_period
    FROM transacoes LEFT JOIN readings ON text = dtcriacao
),
lines AS (
    SELECT idtransacaoproduto AS line_id, idtransacao AS transaction_id, idproduto AS product_id,
        qtdeproduto AS quantity, vlproduto AS unit_value
    FROM transacao_produto
),
products AS (
    SELECT idproduto AS product_id, descnomeproduto AS product_name,
        desccategoriaproduto AS category
    FROM produtos
),
customer_versions AS (
    SELECT idcliente AS customer_id, qtdepontos AS stored_points, dtcriacao AS created_text,
        dtatualizacao AS updated_text, fltwitch AS fl_twitch, flyoutube AS fl_youtube,
        flemail AS fl_email, flbluesky AS fl_bluesky, flinstagram AS fl_instagram,
        idenvio AS delivery_id, created.day AS registered_day, created.moment AS registered_at,
        updated.moment AS updated_at
    FROM (FROM clientes UNION ALL BY NAME FROM clientes_delta)
    LEFT JOIN readings created ON created.text = dtcriacao
    LEFT JOIN readings updated ON updated.text = dtatualizacao
),
customers AS (FROM customer_versions WHERE delivery_id IS NULL),
product_rows AS (
    FROM transactions LEFT JOIN lines USING (transaction_id) LEFT JOIN products USING (product_id)
),
deciding_changes AS (
    FROM transacoes_delta
    QUALIFY row_number() OVER (PARTITION BY idtransacao ORDER BY idmudanca DESC) = 1
),
-- Transactions of known customers: those with a time, and those dated up to the period's close.
timed AS (FROM transactions WHERE customer_id IS NOT NULL AND moment IS NOT NULL),
history AS (FROM transactions WHERE customer_id IS NOT NULL AND day <= DATE '2025-06-30')
