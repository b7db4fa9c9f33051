SELECT md5(concat_ws(',', distribution_center_id, name, ${float_text of=latitude}, ${float_text of=longitude}))
    AS distribution_center_key, *
FROM ${silver_centers}
