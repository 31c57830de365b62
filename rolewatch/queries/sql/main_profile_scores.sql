SELECT posting_key, fit_score, verdict
FROM profile_scores
WHERE profile_id = (SELECT min(profile_id) FROM candidate_profiles)
