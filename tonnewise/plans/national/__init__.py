"""National emission accounts, one workbook per country."""
