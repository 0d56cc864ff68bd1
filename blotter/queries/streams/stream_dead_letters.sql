WITH $attempts
SELECT *, if(recovered_at IS NULL, 'DEAD', 'RECOVERED') AS status FROM deaths
