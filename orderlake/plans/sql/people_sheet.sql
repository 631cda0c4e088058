SELECT "Person" AS person, "Region" AS region FROM region_managers
