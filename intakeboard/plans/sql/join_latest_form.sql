-- uses: last_forms
SELECT application_id, form_id AS last_form_id, submitted_at AS last_form_at, title AS last_form_title FROM last_forms
