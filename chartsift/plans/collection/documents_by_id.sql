SELECT * FROM clinical_docs SEMI JOIN requested_docs USING (id)
