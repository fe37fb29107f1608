SELECT user_id, COUNT(DISTINCT spell_id) AS entries
FROM arrears_spells
GROUP BY user_id
