SELECT DATE '2025-09-01' + n::INTEGER AS day FROM range(30) AS numbers(n)
