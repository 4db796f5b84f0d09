-- with: walks
SELECT phn, upstream, if(again, NULL, reached) AS root_host, if(again, NULL, hops) AS hops,
       again AS loops
FROM walks QUALIFY walks.hops = max(walks.hops) OVER (PARTITION BY phn)
