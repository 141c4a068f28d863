SELECT * FROM search_documents WHERE text_type_code = 'Description of Event or Problem'
