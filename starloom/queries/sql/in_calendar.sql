created_at BETWEEN DATE '2016-01-01' AND DATE '2030-12-31'
