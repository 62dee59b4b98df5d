WITH accounts AS (
    SELECT a.id AS account_id, a.order_user_id AS user_id,
           coalesce(sum(s.total_sum - s.bonus_payment), 0)::DECIMAL(28, 2) AS paid_sum
    FROM stg_bonus_users a
    LEFT JOIN closed_sales s ON s.user_id = a.order_user_id
    GROUP BY a.id, a.order_user_id
)
SELECT a.*, r.id AS rank_id, r.name AS rank_name, r.bonus_percent
FROM accounts a
LEFT JOIN stg_bonus_ranks r ON r.min_payment_threshold <= a.paid_sum
QUALIFY row_number() OVER (PARTITION BY a.account_id ORDER BY r.min_payment_threshold DESC, r.id) = 1
