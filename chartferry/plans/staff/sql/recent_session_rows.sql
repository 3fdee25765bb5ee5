-- The session rows of the last nine months, repeats included.
SELECT * FROM connect_session WHERE create_dttm > TIMESTAMP '2024-10-01 12:00:00'
