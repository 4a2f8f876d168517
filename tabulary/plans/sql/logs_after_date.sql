-- Log rows dated after 2021-12-30.
SELECT * FROM user_logs WHERE datetime >= TIMESTAMP '2021-12-31 00:00:00'
