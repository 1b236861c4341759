-- Stratified 80/20 split of the snapshot: the first quota rows of each class in hash order are test.
SELECT r.student_id, r.placement_status, CASE WHEN r.rk < q.quota THEN 'test' ELSE 'train' END AS split
FROM ({hash_ranked_snapshot}) r JOIN ({stratified_test_quotas}) q USING (placement_status)
