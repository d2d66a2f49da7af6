-- A named field of a split cash movement or trade line.
CASE WHEN fields[list_position(header, '%1')] NOT IN ('', 'NULL', 'null', 'None')
     THEN fields[list_position(header, '%1')] END
