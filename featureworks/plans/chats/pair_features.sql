WITH contacts AS (
    SELECT pair_id, [
        a.f1, a.f2, a.f3, a.f4, a.f5, a.f6, a.f7, a.f8, a.f9, a.f10, a.f11, a.f12, a.f13,
        b.f1, b.f2, b.f3, b.f4, b.f5, b.f6, b.f7, b.f8, b.f9, b.f10, b.f11, b.f12, b.f13
    ] AS features
    FROM chat_pairs JOIN chat_users a ON node1_id = a.node_id JOIN chat_users b ON node2_id = b.node_id
)
SELECT pair_id, features, list_count(features)::INT AS n_known, list_sum(features)::BIGINT AS row_sum,
    list_avg(features) AS row_mean, list_var_samp(features) AS row_var, list_stddev_samp(features) AS row_std
FROM contacts
