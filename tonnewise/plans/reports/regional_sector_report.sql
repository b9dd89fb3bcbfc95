-- The figures of the regional sector report.
SELECT name, year, sector, tonnes FROM sector_figures WHERE level = 'regional'
