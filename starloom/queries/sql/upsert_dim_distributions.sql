WITH source AS ${dim_distributions}
FROM source UNION ALL FROM ${dim_distributions snapshot=prev} ANTI JOIN source USING (distribution_center_key)
