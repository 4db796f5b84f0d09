-- with: routed
SELECT translate(payload, chr(10) || chr(13), '  ') AS payload FROM routed WHERE forwarded
