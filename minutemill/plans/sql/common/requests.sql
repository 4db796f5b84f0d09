SELECT DISTINCT * FROM edge_requests
