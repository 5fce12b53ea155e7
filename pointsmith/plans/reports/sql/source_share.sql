SELECT source_system, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM transactions GROUP BY source_system
