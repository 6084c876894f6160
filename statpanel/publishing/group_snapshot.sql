SELECT *, race_category[1:5] AS race_cat_short
FROM typed_race_estimates
WHERE time = 2018 AND race_category IN ('White alone, not Hispanic', 'Black alone, not Hispanic')
