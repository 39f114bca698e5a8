WITH {built_tables}
SELECT color_id, color_name FROM colors
