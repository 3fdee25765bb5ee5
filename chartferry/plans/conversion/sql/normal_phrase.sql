-- The phrase that an extract row is tested against, or null if no flag rule applies to it.
CASE WHEN result_text = 'Normal External Exam' THEN 'External exam unremarkable' ELSE (
    SELECT phrase
    FROM (VALUES
        ('Anterior Chamber', 'AC', 'AC', 'Unremarkable depth, no cells or flare'),
        ('Anterior Vitreous', 'Virteous', 'Vitreous', 'Clear'),
        ('Conjunctiva/Sclera', 'Conjunctiva', 'Conjunctiva', 'White and quiet'),
        ('Cornea', 'Cornea', 'Cornea', 'Unremarkable tear film, epithelium, stroma'),
        ('Disc', 'Disc', 'Disc', 'Pink, flat, sharp margins'),
        ('Iris', 'Iris', 'Iris', 'Unremarkable'),
        ('Lens', 'Lens', 'Lens', 'Clear, with normal capsule, cortex, and nucleus'),
        ('Lids, Lashes', 'Lids', 'Lids', 'Unremarkable'),
        ('Macula', 'Macula', 'Macula', 'Unremarkable'),
        ('Periphery', 'Periphery', 'Periphery', 'Unremarkable'),
        ('Vessels', 'Vessels', 'Vessels', 'Unremarkable course and caliber'),
        ('Vitreous', 'Vitreous', 'Vitreous', 'Clear')
    ) parts (stem, right_name, left_name, phrase)
    WHERE result_text = stem || ' OD'
          AND target_data_element = 'Right Eye ' || right_name || ' Normal'
       OR result_text = stem || ' OS'
          AND target_data_element = 'Left Eye ' || left_name || ' Normal'
) END
