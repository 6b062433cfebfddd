-- Census tract of each gold sale by testing every tract (brute force), Lambert-93 projection.
WITH g AS (SELECT id_mutation, longitude, latitude FROM (@@gold_rows@@)),
p AS (
  SELECT id_mutation, 700000 + r * sin(th) AS x, 12655612.049876 - r * cos(th) AS y FROM (
    SELECT id_mutation,
           11754255.426096 * exp(-0.7256077650532670 * ln(tan(pi() / 4 + radians(latitude) / 2)
             * pow((1 - 0.0818191910428158 * sin(radians(latitude))) / (1 + 0.0818191910428158 * sin(radians(latitude))),
                   0.0818191910428158 / 2))) AS r,
           0.7256077650532670 * (radians(longitude) - radians(3.0)) AS th
    FROM g)),
hit AS (
  SELECT p.id_mutation, t.code_iris FROM p, tract_shapes t
  WHERE list_sum(list_transform(range(1, len(t.ring)), lambda i:
          CASE WHEN (t.ring[i].y > p.y) <> (t.ring[i + 1].y > p.y)
                AND p.x < (t.ring[i + 1].x - t.ring[i].x) * (p.y - t.ring[i].y) / (t.ring[i + 1].y - t.ring[i].y)
                          + t.ring[i].x THEN 1 ELSE 0 END)) % 2 = 1)
SELECT p.id_mutation, p.x AS x_l93, p.y AS y_l93, min(hit.code_iris) AS code_iris
FROM p LEFT JOIN hit USING (id_mutation) GROUP BY p.id_mutation, p.x, p.y
