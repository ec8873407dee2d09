-- The charge id of each request, from the DNS namespace and its key.
SELECT request_id, effective_key,
       'CHG-' || upper(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(effective_key))[1:12]) AS charge_id,
       cents AS amount_cents
FROM keyed_charges
