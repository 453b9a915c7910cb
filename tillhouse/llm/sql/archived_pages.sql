-- Each page's payload with its SHA-1 in base32, and the page whose response holds that payload.
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response,
           sha1(coalesce(html, '')) AS digest
    FROM pages
), digits AS (
    SELECT *, array_to_string([lpad(bin(('0x' || digest[place])::INT), 4, '0') FOR place IN range(1, 41)], '') AS bits
    FROM payloads
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, place, 5))::INT + 1]
            FOR place IN range(1, 161, 5)],
           '') AS payload_digest,
       if(page_id = response, 'response', 'revisit') AS record_type,
       nullif(response, page_id) AS refers_to
FROM digits
