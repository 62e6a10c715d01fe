-- The tier ladder.
SELECT id, tier_name, minimum_purchase, tier_percentage FROM fee_tiers
