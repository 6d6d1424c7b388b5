-- URL-decoded payloads of plainly encoded lines, ltype as sent.
{classified_log}
SELECT topic, "partition", "offset", body AS payload, ltype_out AS ltype, bad_encoding
FROM classified WHERE has_log AND plain
