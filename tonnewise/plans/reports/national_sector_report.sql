-- The figures of the national sector report.
SELECT name, year, sector, tonnes FROM sector_figures WHERE level = 'national'
