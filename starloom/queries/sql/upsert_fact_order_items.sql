SELECT merged.* FROM ${fact_merge_pairs}
