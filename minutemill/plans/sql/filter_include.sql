-- with: routed
SELECT seq, arrived_at, shipper, payload FROM routed WHERE route = 'include'
