SELECT Provider_ID, Provider_Name, Phone FROM provider WHERE length(Phone) <> 10
