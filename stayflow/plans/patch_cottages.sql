WITH ch AS (SELECT DISTINCT * FROM entity_changes
            WHERE target = 'cottages' AND op = 'patch' AND target_id IN (SELECT id FROM cottages)),
v AS (SELECT * FROM ch WHERE NOT (
        (list_contains(coalesce(set_fields, []), 'name') AND name IS NULL)
     OR (list_contains(coalesce(set_fields, []), 'type') AND type IS NULL)
     OR (list_contains(coalesce(set_fields, []), 'price') AND price IS NULL)
     OR (list_contains(coalesce(set_fields, []), 'max_guests') AND max_guests IS NULL))),
f AS (SELECT target_id, seq, ts, unnest(set_fields) AS field, name, type, description, price, max_guests, amenities, status
      FROM v),
last AS (
  SELECT target_id,
    arg_max({'v': name}, seq) FILTER (WHERE field = 'name') AS n,
    arg_max({'v': type}, seq) FILTER (WHERE field = 'type') AS t,
    arg_max({'v': description}, seq) FILTER (WHERE field = 'description') AS d,
    arg_max({'v': price}, seq) FILTER (WHERE field = 'price') AS p,
    arg_max({'v': max_guests}, seq) FILTER (WHERE field = 'max_guests') AS g,
    arg_max({'v': amenities}, seq) FILTER (WHERE field = 'amenities') AS a,
    arg_max({'v': status}, seq) FILTER (WHERE field = 'status') AS s
  FROM f GROUP BY target_id),
upd AS (SELECT target_id, arg_max(ts, seq) AS ts FROM v GROUP BY target_id)
SELECT c.id,
       CASE WHEN l.n IS NOT NULL THEN l.n.v ELSE c.name END AS name,
       CASE WHEN l.t IS NOT NULL THEN l.t.v ELSE c.type END AS type,
       CASE WHEN l.d IS NOT NULL THEN l.d.v ELSE c.description END AS description,
       CASE WHEN l.p IS NOT NULL THEN l.p.v ELSE c.base_price END AS base_price,
       CASE WHEN l.g IS NOT NULL THEN l.g.v ELSE c.max_guests END AS max_guests,
       CASE WHEN l.a IS NOT NULL THEN l.a.v ELSE c.amenities END AS amenities,
       CASE WHEN l.s IS NOT NULL THEN coalesce(l.s.v = 'active', false) ELSE c.is_active END AS is_active,
       coalesce(u.ts, c.updated_at) AS updated_at
FROM cottages c LEFT JOIN last l ON l.target_id = c.id LEFT JOIN upd u ON u.target_id = c.id
