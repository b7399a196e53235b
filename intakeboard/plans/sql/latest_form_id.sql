-- uses: last_forms
SELECT application_id, form_id AS last_form_id FROM last_forms
