SELECT * FROM merchant_orders
QUALIFY row_number() OVER (ORDER BY sha256('42|sample|' || order_id)) <= count(*) OVER () // 2
