-- An extract row's value under the exam rules.
CASE WHEN ${normal_phrase} = result_val THEN '1'
     WHEN ${normal_phrase} IS NOT NULL THEN '0'
     ELSE coalesce(MAP {'Iris Color OD': 'Iris Color Right:',
                        'Iris Color OS': 'Iris Color Left:'}[result_text], '') || result_val END
