-- The streamed profile ends up as the batch one.
-- uses: balance_profile
FROM balance_profile
