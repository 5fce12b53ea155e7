WITH RECURSIVE redemptions AS (
    SELECT transaction_id, customer_id, points,
        count(*) FILTER (points < 0) OVER account AS turn,
        (sum(greatest(points, 0)) OVER account)::BIGINT AS earned
    FROM transactions WHERE customer_id IS NOT NULL
    WINDOW account AS (PARTITION BY customer_id ORDER BY moment NULLS FIRST, transaction_id)
    QUALIFY points < 0
),
replayed AS (
    SELECT *, earned AS balance_before FROM redemptions WHERE turn = 1
    UNION ALL
    SELECT later.*, done.balance_before + later.earned - done.earned
        + CASE WHEN done.balance_before + done.points >= 0 THEN done.points ELSE 0 END
    FROM replayed done
    JOIN redemptions later ON later.customer_id = done.customer_id AND later.turn = done.turn + 1
)
SELECT transaction_id, customer_id, points, balance_before, -points - balance_before AS shortfall
FROM replayed WHERE shortfall > 0
