-- Every delivered order row, repeats included.
SELECT trade_no, title, money, user_id, create_time, ingest_time, seq FROM course_orders
