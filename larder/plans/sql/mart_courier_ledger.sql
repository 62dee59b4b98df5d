SELECT courier_id, settlement_year, settlement_month, courier_name, orders_count,
       orders_total_sum::DECIMAL(14, 2) AS orders_total_sum, rate_avg,
       COLUMNS('_fee$|^courier_.*_sum$')::DECIMAL(14, 2)
FROM unchecked_ledger
WHERE length(courier_name) <= 100 AND COLUMNS('_(sum|fee)$') < 1000000000000
