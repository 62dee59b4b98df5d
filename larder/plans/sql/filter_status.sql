SELECT DISTINCT _id AS order_key, update_ts, final_status AS order_status
FROM order_docs
WHERE final_status IN ('CLOSED', 'CANCELLED')
