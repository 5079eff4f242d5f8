SELECT * FROM clinical_docs WHERE ipp = '000000000' AND source IN ('CR', 'Fiche tumeur')
