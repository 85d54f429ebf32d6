-- An expression: the surrogate key of the list of texts named "parts".
md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN parts], '-'))
