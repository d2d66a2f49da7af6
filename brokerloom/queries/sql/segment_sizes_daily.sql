-- The size of each winner and loser segment, worked out anew for every date.
WITH dates AS {{days: DATE '2024-08-02', DATE '2025-06-01'}},
repeat_depositors AS (
    SELECT day, user_id
    FROM dates JOIN {{movements}} ON transaction_created <= day AND kind = 'deposit'
    WHERE user_id IN (SELECT user_id FROM users)
    GROUP BY ALL HAVING count(*) > 1
),
standings AS (
    SELECT day, user_id, max(position_created) AS last_trade, sign({{sum: net_pnl_real}}) AS side
    FROM repeat_depositors JOIN trades USING (user_id)
    WHERE position_created <= day
    GROUP BY ALL
),
grid AS (SELECT *, unnest([1, -1]) AS side FROM (SELECT day, unnest([7, 15, 30]) AS horizon FROM dates))
SELECT
    g.day AS as_of_date, if(g.side > 0, 'Ganhadores ', 'Perdedores ') || horizon || ' Dias' AS segment,
    count(user_id) AS user_count
FROM grid g LEFT JOIN standings s ON s.day = g.day AND s.side = g.side AND last_trade >= g.day - horizon
GROUP BY ALL
