SELECT * FROM call_log WHERE fecha >= TIMESTAMP '2024-02-17 16:20:00'
