-- with: routed
SELECT seq, payload, route FROM routed WHERE forwarded
