-- Each sample once, if its well is known and it has a time and a possible value.
SELECT DISTINCT sample_id, well_id, sampled_at, nitrate_mg_l
FROM well_samples
SEMI JOIN wells USING (well_id)
WHERE sampled_at IS NOT NULL AND isfinite(nitrate_mg_l) AND nitrate_mg_l >= 0
