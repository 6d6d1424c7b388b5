-- Decoded payload and ltype of obfuscated lines.
{classified_log}
SELECT topic, "partition", "offset", body AS payload, ltype_out AS ltype, bad_encoding, missing_ltype
FROM classified WHERE has_log AND NOT plain
