-- Sheets of every month start in the range, each tagged with its month.
${sheet_months}
