-- The words for a missing value on the way into the warehouse.
SELECT {{null_words}} || ['none', 'NONE', 'NAN', 'NaT', 'nat', 'NAT']
