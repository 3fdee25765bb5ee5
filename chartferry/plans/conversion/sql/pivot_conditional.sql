SELECT *, if(pivot_column = 'Slit_Lamp_Fundus_Right_Eye_Conjunctiva_EYE_104', target_data_val, NULL)
          AS right_eye_conjunctiva
FROM ${convert_exam_prepivot}
