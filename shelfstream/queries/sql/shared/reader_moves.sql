SELECT * FROM moves WHERE action IN ('pret', 'retour') AND login NOT IN ('', 'user1')
