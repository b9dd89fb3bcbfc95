-- The figures of the municipal sector report.
SELECT name, year, sector, tonnes FROM sector_figures WHERE level = 'municipal'
