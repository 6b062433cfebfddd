-- Most recent 50 estimates of every user.
SELECT user_id, CAST(rank AS INT) AS rank, id, created_at, commune, estimated_price FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, id DESC) AS rank
  FROM (SELECT DISTINCT ON (id) * FROM estimates)) WHERE rank <= 50
