SELECT delivery_key, order_key, courier_id, order_month, order_total::DECIMAL(28, 2) AS order_total, tier,
       order_pay::DECIMAL(28, 4) AS order_pay, percentage < minimum AS minimum_applied,
       (tip_sum * 0.95)::DECIMAL(28, 4) AS tip_share
FROM priced_deliveries
