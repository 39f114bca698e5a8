-- Repeated ids are taken to repeat the same row; with differing rows the first delivery decides.
WITH p AS {parsed_staging},
firsts AS (
  SELECT phone, min(id) AS first_id,
         arg_min(struct_pack(f := first_name, l := last_name), struct_pack(i := id, f := first_name, l := last_name)) AS n
  FROM p WHERE phone IS NOT NULL
  GROUP BY phone)
SELECT phone, first_id, n.f AS first_name, n.l AS last_name FROM firsts
