-- An extract row's value under the prescription rules: a label, if any, and the decoded text.
CASE WHEN result_text = 'Nystagmus' THEN (result_val IS DISTINCT FROM 'Absent')::INT::VARCHAR
     WHEN target_data_element SIMILAR TO '((Right|Left) Eye )?Type'
     THEN if(form_name SIMILAR TO 'Optical Rx \((Soft|Specialty) Contacts\)', 'Contacts', 'Glasses')
     ELSE coalesce((
         SELECT label || ': '
         FROM (VALUES
             ('Vision Correction Substitutions (SCL|GP)', 'Substitution'),
             ('Vision Correction Disposal Schedule (SCL|GP)', 'Disposal'),
             ('Vision Correction Contact Refill (SCL|GP)', 'Refill'),
             ('Vision Correction Ordering Provider (SCL|GP|GL)', 'Ordered by'),
             ('Vision Correction Reason For (SCL|GP|GL)', 'Correction for'),
             ('Vision Correction (OD|OS) Contact Color GP', 'Contact color'),
             ('Vision Correction Type GL', 'Glass Type'),
             ('Vision Correction Prism Type GL', 'Prism Type'),
             ('Vision Correction Expiration Date GL', 'Expiration'),
             ('Vision Correct Recommend Lens Enhance GL', 'Rec enhancement'),
             ('Correct Recommend Lens Enhance Sub GL', 'Rec enhancement subs')
         ) detail_labels (titles, label)
         WHERE result_text SIMILAR TO titles
     ), '') || CASE
         WHEN result_text SIMILAR TO 'Vision Correction Expiration Date (SCL|GP|GL)'
         THEN format('{}-{}-{}', result_val[3:6], result_val[7:8], result_val[9:10])
         WHEN result_text = 'Tonometry Time of Day'
         THEN format('{}:{}:{}', result_val[11:12], result_val[13:14], result_val[15:16])
         ELSE result_val END
END
