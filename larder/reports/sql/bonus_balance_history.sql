SELECT *, min(balance) OVER (PARTITION BY user_id ORDER BY balance_date) AS lowest_balance
FROM (
    SELECT user_id, order_ts::DATE AS balance_date, sum(bonus_grant)::DECIMAL(28, 2) AS granted,
           sum(bonus_payment)::DECIMAL(28, 2) AS spent,
           (sum(sum(bonus_grant - bonus_payment)) OVER (PARTITION BY user_id ORDER BY balance_date))
               ::DECIMAL(28, 2) AS balance
    FROM closed_sales
    GROUP BY user_id, balance_date
)
