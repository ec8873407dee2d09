-- The whole campaign list.
SELECT * FROM campaign
