-- One row per account entry, with its member.
SELECT personnel_id, unnest(accounts, recursive := true) FROM personnel
